"""Shared DuckDB SQL fragments used by the reference SQL of the jobs."""

from __future__ import annotations

from presswatch.topic import ENVIRONMENT, Topic


def sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def sql_time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{14}}') "
            f"THEN try_strptime({col}, '%Y%m%d%H%M%S') END")


def sql_day(col: str) -> str:
    return f"CAST({sql_time(col)} AS DATE)"


def sql_items(col: str) -> str:
    return f"list_filter(string_split({col}, ';'), lambda x: x <> '')"


def sql_lead(col: str, lead: int) -> str:
    return (f"list_filter(string_split(regexp_extract({col}, '^((?:[A-Z_]+;){{1,{lead}}})', 1), ';'), "
            f"lambda x: x <> '')")


def sql_like_any(col: str, topic: Topic) -> str:
    return "(" + " OR ".join(f"{col} LIKE '%{p}%'" for p in topic.patterns) + ")"


def strict_cte(topic: Topic = ENVIRONMENT) -> str:
    """CTE ``strict``: the strict topic corpus."""
    return f"""
strict AS (
  SELECT record_id, {sql_time('published_at')} AS published_ts, source, doc_url, themes,
         persons, organizations, locations,
         TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) AS tone,
         CAST(len(list_filter(lead, lambda t: list_contains({sql_list(topic.keys)}, t))) AS INTEGER) AS topic_themes,
         CAST(len(lead) AS INTEGER) AS lead_themes
  FROM (SELECT *, {sql_lead('themes', topic.lead)} AS lead FROM (SELECT DISTINCT * FROM gkg_records))
  WHERE len(list_filter(lead, lambda t: list_contains({sql_list(topic.keys)}, t))) > 0
)"""


MENTIONS_CTE = """
m AS (SELECT DISTINCT * FROM mention_records)"""

EVENT_COUNTRIES_CTE = """
ec AS (
  SELECT DISTINCT event_id, actor1_geo_country AS fips FROM event_records
  UNION
  SELECT DISTINCT event_id, actor2_geo_country AS fips FROM event_records
)"""

TOPIC_URLS_CTE = """
urls AS (SELECT DISTINCT doc_url FROM strict WHERE doc_url IS NOT NULL)"""

FLAGGED_CTE = """
flagged AS (
  SELECT m.*, (u.doc_url IS NOT NULL) AS is_topic
  FROM m LEFT JOIN urls u ON m.doc_url = u.doc_url
)"""

DOMAINS_CTE = """
dom AS (SELECT DISTINCT domain, fips, country FROM domain_lookup)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


COV_ACTOR_CTE = f"""
cov AS (
  SELECT ec.fips, {sql_day('f.mention_time')} AS day, CAST(count(f.doc_url) AS BIGINT) AS total_mentions,
         CAST(count(*) FILTER (WHERE f.is_topic) AS BIGINT) AS topic_mentions,
         CAST(count(*) FILTER (WHERE f.is_topic) AS DOUBLE) / nullif(count(f.doc_url), 0) AS share
  FROM flagged f JOIN ec ON f.event_id = ec.event_id GROUP BY ALL
)"""

COV_PUBLISHER_CTE = f"""
covp AS (
  SELECT d.fips, d.country, {sql_day('f.mention_time')} AS day,
         CAST(count(f.doc_url) AS BIGINT) AS total_mentions,
         CAST(count(*) FILTER (WHERE f.is_topic) AS BIGINT) AS topic_mentions,
         CAST(count(*) FILTER (WHERE f.is_topic) AS DOUBLE) / nullif(count(f.doc_url), 0) AS share
  FROM flagged f LEFT JOIN dom d ON f.source = d.domain GROUP BY ALL
),
covps AS (
  SELECT fips, day, CAST(sum(total_mentions) AS BIGINT) AS total_mentions,
         CAST(sum(topic_mentions) AS BIGINT) AS topic_mentions,
         CAST(sum(topic_mentions) AS DOUBLE) / nullif(sum(total_mentions), 0) AS share
  FROM covp GROUP BY fips, day
)"""

CROSSWALK_CTE = """
cl AS (SELECT upper(trim(iso2)) AS iso2, iso3, trim(country) AS country, region FROM country_list),
fc AS (SELECT DISTINCT fips, nullif(iso2, '-') AS iso2 FROM fips_codes WHERE nullif(iso2, '-') IS NOT NULL),
cw AS (
  SELECT fips, iso2, iso3, country, region FROM (
    SELECT fc.fips, cl.iso2, cl.iso3, cl.country, cl.region,
           row_number() OVER (PARTITION BY fc.fips ORDER BY cl.iso2, cl.iso3, cl.country, cl.region NULLS FIRST) AS rn
    FROM fc JOIN cl ON fc.iso2 = cl.iso2) WHERE rn = 1
)"""


def enriched_cte(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT c.fips, cw.iso2, cw.country, cw.region, c.day, c.total_mentions, c.topic_mentions, c.share
  FROM {source} c JOIN cw ON c.fips = cw.fips WHERE c.day IS NOT NULL
)"""


def trimmed_cte(name: str, source: str, q: float = 0.05) -> str:
    return f"""
{name} AS (
  SELECT * FROM {source}
  WHERE total_mentions > (SELECT quantile_cont(CAST(total_mentions AS DOUBLE), {q}) FROM {source})
)"""


def actor_ctes(topic: Topic = ENVIRONMENT) -> list[str]:
    return [strict_cte(topic), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE, EVENT_COUNTRIES_CTE,
            COV_ACTOR_CTE, CROSSWALK_CTE, enriched_cte("enr", "cov")]


def publisher_ctes(topic: Topic = ENVIRONMENT) -> list[str]:
    return [strict_cte(topic), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE, DOMAINS_CTE,
            COV_PUBLISHER_CTE, CROSSWALK_CTE, enriched_cte("enrp", "covps")]


def both_ctes(topic: Topic = ENVIRONMENT) -> list[str]:
    return [strict_cte(topic), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE, EVENT_COUNTRIES_CTE,
            DOMAINS_CTE, COV_ACTOR_CTE, COV_PUBLISHER_CTE, CROSSWALK_CTE,
            enriched_cte("enr", "cov"), enriched_cte("enrp", "covps")]
