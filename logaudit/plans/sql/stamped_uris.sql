-- Each distinct URI with the run's stamp.
SELECT DISTINCT uri, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at FROM request_log
