"""Column expressions: all built-in Spark functions, so they stay inside
whole-stage code generation and can be combined with a user's own."""

from logaudit.functions.landing import archived_path, escape_glob, is_landing_object
from logaudit.functions.privacy import sha256_hex
from logaudit.functions.status import is_error, is_success
from logaudit.functions.time import utc_date

__all__ = [
    "archived_path",
    "escape_glob",
    "is_error",
    "is_landing_object",
    "is_success",
    "sha256_hex",
    "utc_date",
]
