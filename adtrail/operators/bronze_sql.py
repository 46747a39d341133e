"""DuckDB SQL stating the bronze load over tables ``log_lines`` and ``log_files``."""

from adtrail.schemas import RAW_FIELDS
from pyspark.sql.types import DoubleType, IntegerType, LongType

_WHOLE = "'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _typed_and_ok(i: int, name: str, dtype) -> tuple[str, str]:
    f = f"f[{i + 1}]"
    if isinstance(dtype, (LongType, IntegerType)):
        sql_type = "BIGINT" if isinstance(dtype, LongType) else "INTEGER"
        typed = f"TRY_CAST({f} AS {sql_type})"
        ok = f"({f} = '' OR (regexp_full_match({f}, {_WHOLE}) AND {typed} IS NOT NULL))"
    elif isinstance(dtype, DoubleType):
        typed = f"TRY_CAST({f} AS DOUBLE)"
        ok = f"({f} = '' OR (regexp_full_match({f}, {_DECIMAL}) AND {typed} IS NOT NULL))"
    else:
        typed, ok = f, "TRUE"
    return f'CASE WHEN {f} = \'\' THEN NULL ELSE {typed} END AS "{name}"', ok


_COLS = [_typed_and_ok(i, n, t) for i, (n, t) in enumerate(RAW_FIELDS)]

# The first field, in column order, that does not parse.
_FIRST_PROBLEM = "\n             ".join(
    f"WHEN NOT {ok} THEN 'unparsable {name}'"
    for (name, _), (_, ok) in zip(RAW_FIELDS, _COLS)
    if ok != "TRUE"
)

_PARSED = f"""
WITH chosen AS (
    SELECT DISTINCT file_path FROM log_files WHERE file_path LIKE '%.tsv'
    UNION ALL
    SELECT DISTINCT file_path FROM log_files WHERE file_path LIKE '%.csv'
        AND NOT EXISTS (SELECT 1 FROM log_files WHERE file_path LIKE '%.tsv')
), body AS (
    SELECT l.file_path, l.line_no, regexp_replace(l.line, '\\r$', '') AS text
    FROM log_lines l JOIN chosen c ON l.file_path = c.file_path
    WHERE l.line_no <> 1
), split AS (
    SELECT *, string_split(text, chr(9)) AS f FROM body
), parsed AS (
    SELECT file_path, line_no,
        CASE WHEN text = '' THEN 'empty line'
             WHEN len(f) <> {len(RAW_FIELDS)}
                 THEN 'expected {len(RAW_FIELDS)} fields, got ' || CAST(len(f) AS VARCHAR)
             {_FIRST_PROBLEM}
        END AS reason,
        {",".join(chr(10) + "        " + typed for typed, _ in _COLS)}
    FROM split
)
"""

LOADED_BRONZE_SQL = (
    _PARSED
    + """
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS BIGINT) AS impression_id,
       * EXCLUDE (file_path, line_no, reason)
FROM parsed WHERE reason IS NULL
"""
)

REJECTED_LINES_SQL = _PARSED + "SELECT file_path, line_no, reason FROM parsed WHERE reason IS NOT NULL"
