"""Reference SQL (DuckDB) for the instrument-list reader, used to test it."""

# The distinct symbols of the instrument list: tokens split at runs of commas
# and white space, without empty tokens or tokens starting with '#'.
UNIVERSE_SQL = r"""
SELECT DISTINCT token AS symbol
FROM (
    SELECT unnest(regexp_split_to_array(line, '[,\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS token
    FROM universe_lines
)
WHERE token <> '' AND NOT starts_with(token, '#')
"""
