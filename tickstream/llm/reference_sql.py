"""DuckDB SQL that states what operators of this subpackage compute."""

#: Views ``pages`` (page_id, url) and ``rules`` (host, path, verdict).
URL_VERDICTS_SQL = r"""
WITH rest AS (
  SELECT page_id, CASE WHEN contains(url, '://')
    THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), parts AS (
  SELECT row_number() OVER () AS n, page_id,
    translate(coalesce(regexp_extract(rest, '^[^/?#]*'), ''),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(rest, '^[^/?#]*([^?#]*)', 1), '') AS path
  FROM rest
), fitting AS (
  SELECT parts.*, r.host || r.path AS rule, r.verdict
  FROM parts LEFT JOIN rules r
    ON (parts.host = r.host OR ends_with(parts.host, '.' || r.host))
    AND starts_with(parts.path, r.path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM fitting
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC NULLS LAST) = 1
"""
