-- Objects whose first line is not their log type's declared header.
SELECT source_file, log_type, regexp_replace(line, '\r$', '') AS header
FROM landing_lines
WHERE line_no = 1
  AND regexp_replace(line, '\r$', '') IS DISTINCT FROM CASE log_type
      WHEN 'requests' THEN 'timestamp,client_ip,method,uri,status_code,response_size_bytes,user_agent'
      WHEN 'shop' THEN 'accessed_date,duration_(secs),network_protocol,ip,bytes,accessed_Ffom,age,gender,country,membership,language,sales,returned,returned_amount,pay_method'
  END
