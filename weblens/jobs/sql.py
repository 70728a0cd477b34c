"""Shared DuckDB building blocks for the statements that state each job's result.

``LOG_LOOKUP_CTES`` states the token, lookup-cleaning and matching rules in
SQL over the views ``access_log`` and ``host_lookup``:

* ``requests``: every log row with ``host`` (token 0) and ``url`` (token 6 or NULL);
* ``cleaned``: two-field lookup lines as stripped ``(host, country)``;
* ``hosts``: one row per host with its greatest country;
* ``matched``: log rows whose host is a lookup host, with ``country``;
* ``one_url``: each host's URL from its last usable line.
"""

LOG_LOOKUP_CTES = r"""
WITH requests AS (
  SELECT log_file, byte_offset, line, t[1] AS host, t[7] AS url
  FROM (SELECT log_file, byte_offset, line, string_split(rtrim(line, ' '), ' ') AS t FROM access_log)
),
lookup_split AS (
  SELECT list_file, line,
         string_split(regexp_replace(
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ',+$', ''), ',') AS f
  FROM host_lookup
),
cleaned AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS host,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
  FROM lookup_split WHERE len(f) = 2
),
hosts AS (SELECT host, max(country) AS country FROM cleaned GROUP BY host),
matched AS (SELECT r.log_file, r.byte_offset, r.line, r.host, r.url, h.country
            FROM requests r JOIN hosts h ON r.host = h.host),
one_url AS (
  SELECT host, url FROM (
    SELECT host, url, row_number() OVER (PARTITION BY host ORDER BY log_file DESC, byte_offset DESC) AS rn
    FROM requests WHERE url IS NOT NULL AND NOT contains(url, ','))
  WHERE rn = 1
),
per_host AS (SELECT o.host, o.url, h.country FROM one_url o JOIN hosts h ON o.host = h.host),
by_country AS (SELECT country, count(*) AS n FROM matched GROUP BY country),
by_country_url AS (SELECT country, url, count(*) AS n FROM matched WHERE url IS NOT NULL GROUP BY country, url),
by_url AS (SELECT url, string_agg(DISTINCT country, ', ' ORDER BY country) AS countries
           FROM matched WHERE url IS NOT NULL GROUP BY url)
"""

#: Common/Combined Log Format fields and UTC time, for statements over ``access_log``.
CLF_CTE = r"""
clf AS (
  SELECT log_file, byte_offset, line, m,
         CASE WHEN m.host <> '' THEN
           timezone('UTC', try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S %z')) END AS ts
  FROM (
    SELECT log_file, byte_offset, line,
           regexp_extract(CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
             '^([^ ]+) ([^ ]+) ([^ ]+) \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" (\d{3}) (\d+|-)(?: "([^"]*)" "([^"]*)")?$',
             ['host', 'ident', 'auth_user', 'stamp', 'method', 'url', 'protocol', 'status', 'bytes', 'referer', 'agent']) AS m
    FROM access_log)
)
"""
