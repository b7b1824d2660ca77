"""Reference SQL, in DuckDB's dialect, for the queries that plain SQL can state.

Each constant computes the same rows as the query of the same name in
``linkloom.plans.queries`` over the input tables registered as views under
their table names. The tests run both and compare them. The SQL is written
for clarity (window functions, plain joins), not for scale.
"""

from __future__ import annotations


def _host(u: str) -> str:
    """Text after the first '://' up to the next '/' or '://'; NULL without '://'."""
    return (
        f"(CASE WHEN strpos({u}, '://') > 0 THEN "
        f"split_part(split_part(substr({u}, strpos({u}, '://') + 3), '://', 1), '/', 1) END)"
    )


def _homepage(u: str) -> str:
    return (
        f"(CASE WHEN strpos({u}, '://') > 0 THEN "
        f"strpos(split_part(substr({u}, strpos({u}, '://') + 3), '://', 1), '/') = 0 END)"
    )


def _tld(h: str) -> str:
    return f"('.' || regexp_extract({h}, '[^.]*$'))"


_IP = r"'^([0-9]{1,10})\.([0-9]{1,10})\.([0-9]{1,10})\.([0-9]{1,10})$'"


def _ip_value(ip: str) -> str:
    octet = [f"CAST(regexp_extract(trim({ip}), {_IP}, {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{o} <= 255" for o in octet)
    return (
        f"(CASE WHEN regexp_matches(trim({ip}), {_IP}) AND {ok} THEN "
        f"{octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END)"
    )


def _ip_text(v: str) -> str:
    return (
        f"(CAST(({v} // 16777216) % 256 AS VARCHAR) || '.' || CAST(({v} // 65536) % 256 AS VARCHAR) || '.' "
        f"|| CAST(({v} // 256) % 256 AS VARCHAR) || '.' || CAST({v} % 256 AS VARCHAR))"
    )


def _normalized(h: str) -> str:
    x = f"lower({h})"
    x = f"regexp_replace({x}, '^.*@', '')"
    x = f"regexp_replace({x}, '[?#].*$', '')"
    x = f"regexp_replace({x}, ':[0-9]+$', '')"
    return f"regexp_replace({x}, '\\.$', '')"


def _trimmed_line(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


AD_HOSTS_CTE = f"""
ad_lines AS (SELECT {_trimmed_line('line')} AS l FROM ad_hosts),
listed AS (
  SELECT DISTINCT regexp_split_to_array(l, '\\s+')[2] AS host FROM ad_lines
  WHERE l <> '' AND NOT starts_with(l, '#') AND regexp_split_to_array(l, '\\s+')[2] IS NOT NULL
)"""


def _gold_ctes(host_fn=lambda h: h) -> str:
    """CTEs ending in ``gold(primary_link, country, frequency, category, is_ad, source)``."""
    link_host = host_fn(_host("url"))
    return f"""
freq AS (SELECT {link_host} AS primary_link, count(*) AS frequency FROM crawled_links GROUP BY 1),
valid AS (SELECT {host_fn('host')} AS host, {_ip_value('ip')} AS v FROM dns_answers),
best_ip AS (SELECT host, min(v) AS v FROM valid WHERE v IS NOT NULL GROUP BY host),
geo AS (
  SELECT b.host, coalesce(cc.country, 'Unknown') AS geo_country
  FROM best_ip b LEFT JOIN ip_ranges r ON b.v BETWEEN r.ip_lo AND r.ip_hi
  LEFT JOIN country_codes cc ON cc.country_code = r.country_code
),
cat_rows AS (SELECT {host_fn(_host('url'))} AS primary_link, url, category FROM url_categories),
cat AS (
  SELECT primary_link, url, category FROM (
    SELECT *, row_number() OVER (PARTITION BY primary_link
      ORDER BY length(url), url, category ASC NULLS LAST) AS rn
    FROM cat_rows WHERE primary_link IS NOT NULL) WHERE rn = 1
),
ad_lines AS (SELECT {_trimmed_line('line')} AS l FROM ad_hosts),
listed AS (
  SELECT DISTINCT {host_fn("regexp_split_to_array(l, '\\s+')[2]")} AS host FROM ad_lines
  WHERE l <> '' AND NOT starts_with(l, '#') AND regexp_split_to_array(l, '\\s+')[2] IS NOT NULL
),
gold AS (
  SELECT f.primary_link,
         coalesce(t.country, g.geo_country) AS country,
         f.frequency,
         c.category,
         (c.category IS NULL AND a.host IS NOT NULL) AS is_ad,
         CASE WHEN t.country IS NOT NULL THEN 'tld' WHEN g.geo_country = 'Unknown' THEN 'unknown'
              WHEN g.geo_country IS NOT NULL THEN 'geo' ELSE 'none' END AS source
  FROM freq f
  LEFT JOIN tld_countries t ON t.tld = {_tld('f.primary_link')}
  LEFT JOIN geo g ON g.host = f.primary_link
  LEFT JOIN cat c ON c.primary_link = f.primary_link
  LEFT JOIN listed a ON a.host = f.primary_link
)"""


GOLD_CTES = _gold_ctes()

HOST_PROFILE = f"""WITH {GOLD_CTES}
SELECT primary_link, country, frequency, category, is_ad FROM gold"""

HOST_PROFILE_NORMALIZED = f"""WITH {_gold_ctes(_normalized)}
SELECT primary_link, country, frequency, category, is_ad FROM gold"""

LINK_HOSTS_CTE = f"""
link_hosts AS (SELECT DISTINCT {_host('url')} AS primary_link FROM crawled_links
               WHERE {_host('url')} IS NOT NULL)"""

COUNTRY_BY_TLD = f"""WITH {LINK_HOSTS_CTE}
SELECT h.primary_link, {_tld('h.primary_link')} AS tld, t.country
FROM link_hosts h LEFT JOIN tld_countries t ON t.tld = {_tld('h.primary_link')}"""

HOST_IP = f"""WITH {LINK_HOSTS_CTE},
valid AS (SELECT host, {_ip_value('ip')} AS v FROM dns_answers),
best AS (SELECT host, min(v) AS v FROM valid WHERE v IS NOT NULL GROUP BY host)
SELECT h.primary_link, {_ip_text('b.v')} AS ip, b.v AS ip_value
FROM link_hosts h LEFT JOIN best b ON b.host = h.primary_link"""

IP_COUNTRY_CODE = f"""WITH
vals AS (SELECT DISTINCT {_ip_value('ip')} AS v FROM dns_answers)
SELECT {_ip_text('v')} AS ip, v AS ip_value, r.country_code
FROM vals LEFT JOIN ip_ranges r ON vals.v BETWEEN r.ip_lo AND r.ip_hi
WHERE v IS NOT NULL"""

CATEGORY_PER_HOST = f"""WITH
cat_rows AS (SELECT {_host('url')} AS primary_link, url, category FROM url_categories)
SELECT primary_link, url, category FROM (
  SELECT *, row_number() OVER (PARTITION BY primary_link
    ORDER BY length(url), url, category ASC NULLS LAST) AS rn
  FROM cat_rows WHERE primary_link IS NOT NULL) WHERE rn = 1"""

AD_HOST_LIST = f"""WITH {AD_HOSTS_CTE}
SELECT host FROM listed"""

AD_LIST_CONFLICTS = f"""WITH {GOLD_CTES}
SELECT primary_link, country, category, frequency FROM gold
WHERE category IS NOT NULL AND primary_link IN (SELECT host FROM listed)"""

COUNTRY_SOURCE_BREAKDOWN = f"""WITH {GOLD_CTES}
SELECT source, count(*) AS hosts, sum(frequency) AS links FROM gold GROUP BY source"""

TLD_FAN_OUT = f"""WITH
fan AS (SELECT tld, list_sort(list(DISTINCT country)) AS countries FROM tld_countries
        GROUP BY tld HAVING count(DISTINCT country) >= 2),
freq AS (SELECT {_host('url')} AS h, count(*) AS n FROM crawled_links GROUP BY 1),
hosts AS (SELECT {_tld('h')} AS tld, count(*) AS hosts, sum(n) AS links FROM freq
          WHERE h IS NOT NULL GROUP BY 1)
SELECT fan.tld, fan.countries, coalesce(hosts.hosts, 0) AS hosts, coalesce(hosts.links, 0) AS links
FROM fan LEFT JOIN hosts ON hosts.tld = fan.tld"""

LINK_TABLE_VALIDATION = """
SELECT id, url, crawled_at, reason FROM (
  SELECT id, url, crawled_at,
    CASE WHEN url IS NULL THEN 'null_url'
         WHEN url = '' THEN 'empty_url'
         WHEN NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'no_scheme'
         WHEN split_part(CASE WHEN starts_with(url, 'https://') THEN substr(url, 9) ELSE substr(url, 8) END,
                         '/', 1) = '' THEN 'empty_host'
         WHEN length(url) > 500 THEN 'too_long' END AS reason
  FROM crawled_links) WHERE reason IS NOT NULL"""

LINKS_PER_DAY = f"""
SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT url) AS distinct_urls, count(DISTINCT {_host('url')}) AS distinct_hosts
FROM crawled_links GROUP BY 1"""

LATE_LINK_ROWS = """
SELECT id, url, crawled_at,
       (epoch_us(prior_max) - epoch_us(crawled_at)) / 1e6 AS lateness_seconds
FROM (SELECT *, max(crawled_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM crawled_links)
WHERE crawled_at IS NOT NULL AND crawled_at < prior_max"""

REPEATED_LINK_LOADS = """
SELECT url, count(*) AS loads, min(id) AS first_id, max(id) AS last_id,
       min(crawled_at) AS first_at, max(crawled_at) AS last_at
FROM crawled_links WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2"""

_LISTED_FILES_CTE = """
listed_files AS (
  SELECT DISTINCT p AS path, split_part(p, '/', 4) AS segment, split_part(p, '/', 6) AS file_name
  FROM (SELECT regexp_replace(path, '^\\s+|\\s+$', '', 'g') AS p FROM crawl_listing)
  WHERE split_part(p, '/', 5) = 'warc'
),
latest AS (
  SELECT file_name, count(*) AS entries,
         arg_max(n_links, (processed_at, coalesce(batch_id, -9223372036854775808))) AS recorded
  FROM (SELECT regexp_extract(path, '[^/]*$') AS file_name, * FROM processed_ledger)
  GROUP BY file_name
)"""

SEGMENT_PROGRESS = f"""WITH {_LISTED_FILES_CTE}
SELECT segment, count(*) AS listed, count(latest.file_name) AS processed,
       count(*) - count(latest.file_name) AS pending, sum(recorded) AS ledger_links
FROM listed_files LEFT JOIN latest USING (file_name) GROUP BY segment"""

ARCHIVE_FETCH_SELECTION = f"""WITH {_LISTED_FILES_CTE}
SELECT path, segment, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY path) AS rn
  FROM listed_files WHERE file_name NOT IN (SELECT file_name FROM latest))
WHERE rn <= 90000"""

DNS_ANSWER_VALIDATION = f"""
SELECT host, count(*) AS answers,
       count(*) FILTER (WHERE v IS NOT NULL) AS valid,
       count(*) FILTER (WHERE ip IS NOT NULL AND v IS NULL) AS malformed,
       count(*) FILTER (WHERE ip IS NULL) AS empty,
       count(*) - count(DISTINCT (ip, resolved_at)) AS repeated,
       count(DISTINCT v) AS distinct_valid
FROM (SELECT host, ip, resolved_at, {_ip_value('ip')} AS v FROM dns_answers) GROUP BY host"""

CATEGORY_LABEL_CONFLICTS = f"""WITH
rows_ AS (SELECT {_host('url')} AS primary_link, url, category FROM url_categories),
pick AS (
  SELECT primary_link, category AS chosen FROM (
    SELECT *, row_number() OVER (PARTITION BY primary_link
      ORDER BY length(url), url, category ASC NULLS LAST) AS rn
    FROM rows_ WHERE primary_link IS NOT NULL) WHERE rn = 1)
SELECT r.primary_link, list_sort(list(DISTINCT r.category) FILTER (WHERE r.category IS NOT NULL)) AS categories,
       count(*) AS urls, any_value(p.chosen) AS chosen
FROM rows_ r JOIN pick p USING (primary_link)
WHERE r.primary_link IS NOT NULL
GROUP BY r.primary_link HAVING count(DISTINCT r.category) >= 2"""

LISTED_AD_HOSTS_SEEN = f"""WITH {AD_HOSTS_CTE},
per_host AS (SELECT {_host('url')} AS host, count(*) AS links FROM crawled_links GROUP BY 1),
labelled AS (SELECT DISTINCT {_host('url')} AS host FROM url_categories WHERE category IS NOT NULL)
SELECT l.host, p.links, (lb.host IS NOT NULL) AS categorised
FROM listed l JOIN per_host p ON p.host = l.host LEFT JOIN labelled lb ON lb.host = l.host"""

TOP_COUNTRIES = f"""WITH {GOLD_CTES},
c AS (SELECT country, count(*) AS count FROM gold GROUP BY country)
SELECT row_number() OVER (ORDER BY count DESC, country ASC NULLS LAST) AS rank, country, count
FROM c ORDER BY rank LIMIT 10"""

TOP_COUNTRY_CATEGORIES = f"""WITH {GOLD_CTES},
pairs AS (SELECT country, category, count(*) AS count FROM gold GROUP BY country, category),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country
              ORDER BY count DESC, category ASC NULLS LAST) AS rn FROM pairs) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY count DESC, country ASC NULLS LAST, category ASC NULLS LAST) AS rank,
       country, category, count
FROM winners ORDER BY rank LIMIT 10"""

TOP_AD_COUNTRIES = f"""WITH {GOLD_CTES},
c AS (SELECT country, count(*) AS count FROM gold WHERE is_ad GROUP BY country),
top AS (SELECT row_number() OVER (ORDER BY count DESC, country ASC NULLS LAST) AS rank, country, count
        FROM c ORDER BY rank LIMIT 10)
SELECT rank, country, count, count * 100.0 / sum(count) OVER () AS share FROM top"""

TOP_AD_PERCENTAGE = f"""WITH {GOLD_CTES},
c AS (SELECT country, count(*) AS total_count, count(*) FILTER (WHERE is_ad) AS ad_count,
             count(*) FILTER (WHERE is_ad) * 100.0 / count(*) AS ad_percentage
      FROM gold GROUP BY country)
SELECT row_number() OVER (ORDER BY ad_percentage DESC, country ASC NULLS LAST) AS rank,
       country, total_count, ad_count, ad_percentage
FROM c ORDER BY rank LIMIT 10"""

TOP_HOSTS_BY_LINKS = f"""WITH
c AS (SELECT {_host('url')} AS primary_link, count(*) AS links FROM crawled_links GROUP BY 1),
n AS (SELECT count(*) AS n FROM crawled_links)
SELECT row_number() OVER (ORDER BY links DESC, primary_link ASC) AS rank, primary_link, links,
       links * 100.0 / n.n AS share
FROM c, n WHERE primary_link IS NOT NULL ORDER BY rank LIMIT 100"""

TOP_HOSTS_PER_COUNTRY = f"""WITH {GOLD_CTES}
SELECT country, rank, primary_link, frequency, category, is_ad FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY frequency DESC, primary_link ASC NULLS LAST) AS rank
  FROM gold) WHERE rank <= 10"""

LINKS_BY_COUNTRY = f"""WITH {GOLD_CTES}
SELECT country, count(*) AS hosts, sum(frequency) AS links,
       coalesce(sum(frequency) FILTER (WHERE is_ad), 0) AS ad_links, count(category) AS categorised_hosts
FROM gold GROUP BY country"""

CATEGORY_MIX_BY_COUNTRY = f"""WITH {GOLD_CTES}
SELECT country, category, count(*) AS domains, sum(frequency) AS links,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY country) AS share
FROM gold GROUP BY country, category"""

SCHEME_SHARE_BY_COUNTRY = f"""WITH {GOLD_CTES},
l AS (SELECT {_host('url')} AS h, url FROM crawled_links),
j AS (SELECT g.country, l.url FROM l JOIN gold g ON g.primary_link = l.h WHERE l.h IS NOT NULL)
SELECT country,
       count(*) FILTER (WHERE starts_with(url, 'http://')) AS http_links,
       count(*) FILTER (WHERE starts_with(url, 'https://')) AS https_links,
       CASE WHEN count(*) FILTER (WHERE starts_with(url, 'http://') OR starts_with(url, 'https://')) > 0
            THEN count(*) FILTER (WHERE starts_with(url, 'https://')) * 100.0
                 / count(*) FILTER (WHERE starts_with(url, 'http://') OR starts_with(url, 'https://')) END
            AS https_share
FROM j GROUP BY country"""

HOMEPAGE_SHARE_BY_HOST = f"""
SELECT primary_link, count(*) AS links, count(*) FILTER (WHERE home) AS homepage_links,
       count(*) FILTER (WHERE home) * 100.0 / count(*) AS share
FROM (SELECT {_host('url')} AS primary_link, {_homepage('url')} AS home FROM crawled_links)
WHERE primary_link IS NOT NULL GROUP BY primary_link"""

SILVER_LINKS = f"""
SELECT id, url, crawled_at, {_host('url')} AS primary_link, {_homepage('url')} AS is_homepage
FROM crawled_links"""

METRICS_REPORT = f"""WITH {GOLD_CTES},
pairs AS (SELECT country, category, count(*) AS n, count(*) FILTER (WHERE is_ad) AS ads
          FROM gold GROUP BY country, category),
by_country AS (SELECT country, sum(n) AS n, sum(ads) AS ads FROM pairs GROUP BY country),
top_cat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country
              ORDER BY n DESC, category ASC NULLS LAST) AS rn FROM pairs) WHERE rn = 1)
SELECT 'domains_by_country' AS metric, country, NULL AS category, CAST(n AS DOUBLE) AS value FROM by_country
UNION ALL SELECT 'domains_by_category', NULL, category, CAST(sum(n) AS DOUBLE) FROM pairs GROUP BY category
UNION ALL SELECT 'top_category_by_country', country, category, CAST(n AS DOUBLE) FROM top_cat
UNION ALL SELECT 'ad_domains_by_country', country, NULL, CAST(ads AS DOUBLE) FROM by_country WHERE ads > 0
UNION ALL SELECT 'ad_percentage_by_country', country, NULL, ads * 100.0 / n FROM by_country"""

RESPONSE_STATUS_SUMMARY = """
SELECT segment, record_type, http_status, lower(trim(split_part(content_type, ';', 1))) AS media_type,
       count(*) AS records, coalesce(sum(octet_length(payload)), 0) AS payload_bytes,
       count(*) FILTER (WHERE payload IS NULL OR octet_length(payload) = 0) AS empty_payloads
FROM warc_records GROUP BY 1, 2, 3, 4"""

FILE_MANIFEST_CSV = "SELECT DISTINCT path FROM warc_records"

# Streaming jobs must end with the same rows as these batch statements.
STREAMING_HOST_FREQUENCY = f"""
SELECT {_host('url')} AS primary_link, count(*) AS frequency FROM crawled_links GROUP BY 1"""

FIRST_URL_LOADS = """
SELECT id, url, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY id) AS rn FROM crawled_links WHERE url IS NOT NULL)
WHERE rn = 1"""

FIRST_SEEN_HOSTS = f"""
SELECT primary_link, id AS first_id, url AS first_url, crawled_at AS first_at FROM (
  SELECT {_host('url')} AS primary_link, *, row_number() OVER (PARTITION BY {_host('url')} ORDER BY id) AS rn
  FROM crawled_links WHERE {_host('url')} IS NOT NULL)
WHERE rn = 1"""

HOURLY_LINK_COUNTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', crawled_at)) AS window_start, count(*) AS links,
       count(*) FILTER (WHERE starts_with(url, 'https://')) AS https_links,
       count(DISTINCT {_host('url')}) AS hosts
FROM crawled_links WHERE crawled_at IS NOT NULL GROUP BY 1"""

STREAMING_GOLD_MERGE = HOST_PROFILE

HOST_FREQUENCY = STREAMING_HOST_FREQUENCY

DOMAINS_BY_COUNTRY = f"""WITH {GOLD_CTES}
SELECT country, count(*) AS count FROM gold GROUP BY country"""

DOMAINS_BY_CATEGORY = f"""WITH {GOLD_CTES}
SELECT category, count(*) AS count FROM gold GROUP BY category"""

AD_DOMAINS_BY_COUNTRY = f"""WITH {GOLD_CTES}
SELECT country, count(*) AS count FROM gold WHERE is_ad GROUP BY country"""

AD_PERCENTAGE_BY_COUNTRY = f"""WITH {GOLD_CTES}
SELECT country, count(*) AS total_count, count(*) FILTER (WHERE is_ad) AS ad_count,
       count(*) FILTER (WHERE is_ad) * 100.0 / count(*) AS ad_percentage
FROM gold GROUP BY country"""

TOP_CATEGORY_BY_COUNTRY = f"""WITH {GOLD_CTES},
pairs AS (SELECT country, category, count(*) AS count FROM gold GROUP BY country, category)
SELECT country, category, count FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY count DESC, category ASC NULLS LAST) AS rn
  FROM pairs) WHERE rn = 1"""

PENDING_FILES = """
SELECT DISTINCT path, segment FROM warc_records
WHERE regexp_extract(path, '[^/]*$') NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM processed_ledger)"""

COUNTRY_NAME = f"""WITH
valid AS (SELECT host, {_ip_value('ip')} AS v FROM dns_answers),
best AS (SELECT host, min(v) AS v FROM valid WHERE v IS NOT NULL GROUP BY host)
SELECT b.host, {_ip_text('b.v')} AS ip, r.country_code, coalesce(cc.country, 'Unknown') AS country
FROM best b LEFT JOIN ip_ranges r ON b.v BETWEEN r.ip_lo AND r.ip_hi
LEFT JOIN country_codes cc ON cc.country_code = r.country_code"""

REFRESH_HOST_ANSWERS = f"""WITH
hosts AS (SELECT DISTINCT {_host('url')} AS host FROM crawled_links),
asked AS (SELECT host FROM hosts WHERE host IS NOT NULL AND {_tld('host')} NOT IN (SELECT tld FROM tld_countries)),
runs AS (SELECT DISTINCT CAST(resolved_at AS DATE) AS run FROM dns_answers),
answers AS (
  SELECT host, CAST(resolved_at AS DATE) AS run, min({_ip_value('ip')}) AS v FROM dns_answers
  GROUP BY ALL HAVING v IS NOT NULL
),
best AS (SELECT host, max(run) AS answered_on, arg_max(v, run) AS v FROM answers GROUP BY host)
SELECT a.host, {_ip_text('b.v')} AS ip, r.country_code, CASE WHEN b.v IS NOT NULL THEN coalesce(cc.country, 'Unknown') END AS country,
       b.answered_on, (SELECT count(*) FROM runs) - (SELECT count(*) FROM runs WHERE run <= coalesce(b.answered_on, DATE '0001-01-01')) AS failed_runs
FROM asked a LEFT JOIN best b USING (host)
LEFT JOIN ip_ranges r ON b.v BETWEEN r.ip_lo AND r.ip_hi
LEFT JOIN country_codes cc ON cc.country_code = r.country_code"""

SITE_SECTION_METRICS = f"""WITH
cut AS (
  SELECT url, {_host('url')} AS primary_link, substr(url, strpos(url, '://') + 3) AS rest FROM crawled_links
),
sections AS (
  SELECT url, primary_link, regexp_extract(substr(rest, length(primary_link) + 1), '^/([^/?#]*)', 1) AS section
  FROM cut WHERE primary_link IS NOT NULL
)
SELECT primary_link, section, count(*) AS links, count(DISTINCT url) AS distinct_urls,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY primary_link) AS share
FROM sections GROUP BY primary_link, section"""

COUNTRY_METRICS_HISTORY = f"""WITH {GOLD_CTES},
loads AS (
  SELECT {_host('url')} AS primary_link, CAST(crawled_at AS DATE) AS day FROM crawled_links
  WHERE crawled_at IS NOT NULL
),
first_loads AS (SELECT primary_link, min(day) AS first_day FROM loads GROUP BY 1)
SELECT d.day, g.country, count(*) AS domains, count(*) FILTER (g.is_ad) AS ad_domains,
       100.0 * count(*) FILTER (g.is_ad) / count(*) AS ad_percentage
FROM (SELECT DISTINCT day FROM loads) d
JOIN first_loads f ON f.first_day <= d.day
JOIN gold g ON g.primary_link IS NOT DISTINCT FROM f.primary_link
GROUP BY d.day, g.country"""

SEGMENT_GROWTH = f"""WITH
fetched AS (
  SELECT segment, CAST(warc_date AS DATE) AS day, warc_date, {_host('target_uri')} AS host
  FROM warc_records WHERE record_type = 'response'
),
firsts AS (
  SELECT segment, day, row_number() OVER (PARTITION BY segment, host ORDER BY warc_date) AS in_segment,
         row_number() OVER (PARTITION BY host ORDER BY warc_date, segment) AS in_crawl
  FROM fetched WHERE host IS NOT NULL
),
new AS (
  SELECT segment, day, count(*) FILTER (in_segment = 1) AS new_hosts, count(*) FILTER (in_crawl = 1) AS new_to_crawl
  FROM firsts GROUP BY segment, day
)
SELECT p.segment, p.day, p.pages, coalesce(new_hosts, 0), coalesce(new_to_crawl, 0)
FROM (SELECT segment, day, count(*) AS pages FROM fetched GROUP BY segment, day) p
LEFT JOIN new USING (segment, day)"""

# The queries below also read page_links (path, record_index, url): each crawled page's distinct absolute links.

LINK_REJECTS_SUMMARY = f"""
SELECT path, {_host('url')} AS link_host, count(*) AS links, min(length(url)) AS min_length,
       list_sort(list(length(url)))[CAST(ceil(count(*) * 5 / 10) AS BIGINT)] AS median_length,
       list_sort(list(length(url)))[CAST(ceil(count(*) * 9 / 10) AS BIGINT)] AS p90_length,
       max(length(url)) AS max_length
FROM page_links WHERE length(url) > 500 GROUP BY 1, 2"""

LINKED_PAGE_STATUS = """WITH
fetched AS (
  SELECT split_part(target_uri, '#', 1) AS url, http_status, warc_date,
         row_number() OVER (PARTITION BY split_part(target_uri, '#', 1)
           ORDER BY warc_date DESC, path DESC, record_index DESC) AS n
  FROM warc_records WHERE record_type = 'response' AND target_uri IS NOT NULL AND http_status IS NOT NULL
),
linked AS (
  SELECT split_part(url, '#', 1) AS url, count(DISTINCT (path, record_index)) AS linking_pages
  FROM page_links GROUP BY 1
)
SELECT url, http_status AS status, warc_date AS fetched_at, http_status >= 400 AS broken, linking_pages
FROM fetched JOIN linked USING (url) WHERE n = 1"""

_EDGES_CTE = f"""edges AS (
  SELECT {_host('r.target_uri')} AS src, {_host('l.url')} AS dst, count(*) AS links
  FROM page_links l JOIN warc_records r USING (path, record_index) GROUP BY 1, 2 HAVING src <> dst
)"""

SITE_AD_LINKS = f"""WITH {GOLD_CTES}, {_EDGES_CTE},
ads AS (SELECT host FROM listed WHERE host NOT IN (SELECT primary_link FROM cat WHERE category IS NOT NULL))
SELECT src, sum(links) AS links, coalesce(sum(links) FILTER (host IS NOT NULL), 0) AS ad_links,
       count(host) AS ad_hosts, 100.0 * coalesce(sum(links) FILTER (host IS NOT NULL), 0) / sum(links) AS ad_share
FROM edges LEFT JOIN ads ON host = dst GROUP BY src"""

COUNTRY_LINK_FLOWS = f"""WITH {GOLD_CTES}, {_EDGES_CTE},
ends AS (SELECT src AS host FROM edges UNION SELECT dst FROM edges),
placed AS (
  SELECT e.host, coalesce(t.country, g.geo_country) AS country
  FROM ends e LEFT JOIN tld_countries t ON t.tld = {_tld('e.host')} LEFT JOIN geo g ON g.host = e.host
)
SELECT s.country AS src_country, d.country AS dst_country, count(*) AS host_pairs, sum(links) AS links,
       100.0 * sum(links) / sum(sum(links)) OVER (PARTITION BY s.country) AS share
FROM edges JOIN placed s ON s.host = src JOIN placed d ON d.host = dst GROUP BY s.country, d.country"""

PAGE_LINK_CHANGES = """WITH
fetches AS (
  SELECT DISTINCT target_uri, path, record_index, warc_date FROM warc_records
  WHERE record_type = 'response' AND http_status = 200 AND payload IS NOT NULL AND target_uri IS NOT NULL
),
steps AS (
  SELECT *, lag(path) OVER w AS old_path, lag(record_index) OVER w AS old_index
  FROM fetches WINDOW w AS (PARTITION BY target_uri ORDER BY warc_date, path, record_index)
),
new AS (SELECT DISTINCT s.*, l.url FROM steps s JOIN page_links l USING (path, record_index)),
old AS (SELECT DISTINCT s.*, l.url FROM steps s JOIN page_links l ON l.path = old_path AND l.record_index = old_index)
SELECT target_uri, path, record_index, warc_date AS changed_at, url, 'added' AS change
FROM new ANTI JOIN old USING (path, record_index, url)
UNION ALL
SELECT target_uri, path, record_index, warc_date, url, 'removed' FROM old ANTI JOIN new USING (path, record_index, url)"""

REGISTERED_DOMAINS = f"""WITH {_gold_ctes(_normalized)},
linked AS (SELECT DISTINCT primary_link AS host, frequency, is_ad FROM gold),
lines AS (SELECT DISTINCT lower(regexp_extract(line, '^\\S*')) AS rule FROM public_suffixes),
rules AS (
  SELECT starts_with(rule, '!') AS excepted, len(string_split(rule, '.')) AS labels,
         '(^|.*\\.)' || replace(replace(ltrim(rule, '!'), '.', '\\.'), '*', '[^.]*') AS pattern
  FROM lines WHERE rule <> '' AND NOT starts_with(rule, '//')
),
suffixes AS (
  SELECT host, coalesce(max(labels - 1) FILTER (excepted), max(labels) FILTER (NOT excepted), 1) AS n
  FROM linked LEFT JOIN rules ON regexp_full_match(host, pattern) GROUP BY host
),
split AS (SELECT l.*, n, string_split(l.host, '.') AS labels FROM linked l LEFT JOIN suffixes s USING (host)),
named AS (
  SELECT *, CASE WHEN {_ip_value('host')} IS NOT NULL THEN host
    WHEN len(labels) > n AND labels[len(labels) - n] <> '' THEN array_to_string(labels[len(labels) - n:], '.') END AS domain
  FROM split
)
SELECT domain, count(host) AS hosts, sum(frequency) AS links, count(*) FILTER (is_ad) AS ad_hosts FROM named GROUP BY domain"""

BY_QUERY = {
    "country_by_tld": COUNTRY_BY_TLD,
    "host_ip": HOST_IP,
    "ip_country_code": IP_COUNTRY_CODE,
    "category_per_host": CATEGORY_PER_HOST,
    "ad_host_list": AD_HOST_LIST,
    "ad_list_conflicts": AD_LIST_CONFLICTS,
    "country_source_breakdown": COUNTRY_SOURCE_BREAKDOWN,
    "tld_fan_out": TLD_FAN_OUT,
    "host_profile_normalized": HOST_PROFILE_NORMALIZED,
    "link_table_validation": LINK_TABLE_VALIDATION,
    "links_per_day": LINKS_PER_DAY,
    "late_link_rows": LATE_LINK_ROWS,
    "repeated_link_loads": REPEATED_LINK_LOADS,
    "segment_progress": SEGMENT_PROGRESS,
    "dns_answer_validation": DNS_ANSWER_VALIDATION,
    "category_label_conflicts": CATEGORY_LABEL_CONFLICTS,
    "listed_ad_hosts_seen": LISTED_AD_HOSTS_SEEN,
    "top_countries": TOP_COUNTRIES,
    "top_country_categories": TOP_COUNTRY_CATEGORIES,
    "top_ad_countries": TOP_AD_COUNTRIES,
    "top_ad_percentage": TOP_AD_PERCENTAGE,
    "top_hosts_by_links": TOP_HOSTS_BY_LINKS,
    "top_hosts_per_country": TOP_HOSTS_PER_COUNTRY,
    "links_by_country": LINKS_BY_COUNTRY,
    "category_mix_by_country": CATEGORY_MIX_BY_COUNTRY,
    "scheme_share_by_country": SCHEME_SHARE_BY_COUNTRY,
    "homepage_share_by_host": HOMEPAGE_SHARE_BY_HOST,
    "response_status_summary": RESPONSE_STATUS_SUMMARY,
    "host_frequency_table": HOST_FREQUENCY,
    "domains_by_country": DOMAINS_BY_COUNTRY,
    "domains_by_category": DOMAINS_BY_CATEGORY,
    "ad_domains_by_country": AD_DOMAINS_BY_COUNTRY,
    "ad_percentage_by_country": AD_PERCENTAGE_BY_COUNTRY,
    "top_category_by_country": TOP_CATEGORY_BY_COUNTRY,
    "country_name": COUNTRY_NAME,
    "refresh_host_answers": REFRESH_HOST_ANSWERS,
    "site_section_metrics": SITE_SECTION_METRICS,
    "country_metrics_history": COUNTRY_METRICS_HISTORY,
    "segment_growth": SEGMENT_GROWTH,
    "link_rejects_summary": LINK_REJECTS_SUMMARY,
    "linked_page_status": LINKED_PAGE_STATUS,
    "site_ad_links": SITE_AD_LINKS,
    "country_link_flows": COUNTRY_LINK_FLOWS,
    "registered_domains": REGISTERED_DOMAINS,
    "page_link_changes": PAGE_LINK_CHANGES,
}
