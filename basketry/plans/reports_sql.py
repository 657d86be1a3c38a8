"""Reference SQL (DuckDB dialect) for the report jobs, with their default parameters."""

from __future__ import annotations

from basketry.plans.mine_sql import (
    BASKETS_CTE,
    CATALOG_CTE,
    RULES_CTE,
    VALID_LOG_CTE,
    _sessions_ctes,
    _with,
    presence_itemsets_ctes,
)

_FAMILY = (VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes(), BASKETS_CTE)

# Confidence printed as the shortest round-trip decimal without exponent; DuckDB's
# double-to-text cast prints the shortest round-trip digits.
RULE_LINES_SQL = _with(*_FAMILY, presence_itemsets_ctes(), RULES_CTE) + """
SELECT k, '[' || array_to_string(antecedent, ', ') || '];[' || array_to_string(itemset, ', ') || '];'
          || CASE WHEN CAST(confidence AS VARCHAR) LIKE '%.%' THEN CAST(confidence AS VARCHAR)
                  ELSE CAST(confidence AS VARCHAR) || '.0' END AS line
FROM rules"""

MIXED_SESSIONS_SQL = _with(VALID_LOG_CTE) + """
, ev AS (SELECT DISTINCT day, user_id, session_id, products, event_type FROM valid)
SELECT session_id, count(*) FILTER (WHERE event_type = 'SALE') AS sale_events,
       count(*) FILTER (WHERE event_type = 'VIEW') AS view_events,
       count(DISTINCT day) AS days, count(DISTINCT user_id) AS users
FROM ev GROUP BY session_id
HAVING count(*) FILTER (WHERE event_type = 'SALE') > 0 AND count(*) FILTER (WHERE event_type = 'VIEW') > 0"""

UNKNOWN_PRODUCTS_SQL = _with(VALID_LOG_CTE, CATALOG_CTE) + """
, t AS (SELECT user_id, unnest(list_distinct(toks)) AS product_id FROM valid)
SELECT product_id, count(*) AS log_rows, count(DISTINCT user_id) AS users
FROM t WHERE product_id NOT IN (SELECT product_id FROM cat) GROUP BY product_id"""

CATALOG_CONFLICTS_SQL = """
SELECT product_id, list_sort(list_distinct(list(replace(family_id, ' ', '')))) AS families, count(*) AS lines
FROM catalog GROUP BY product_id HAVING count(DISTINCT replace(family_id, ' ', '')) >= 2"""

BASKET_SIZE_HISTOGRAM_SQL = _with(*_FAMILY) + """
, pairs AS (SELECT DISTINCT user_id, products, toks FROM valid),
ptok AS (SELECT user_id, unnest(toks) AS t FROM pairs),
users AS (SELECT user_id, count(DISTINCT t) AS size FROM ptok GROUP BY user_id),
sizes AS (SELECT 'session' AS level, len(items) AS size FROM baskets UNION ALL SELECT 'user', size FROM users)
SELECT level, CAST(size AS INTEGER) AS size, count(*) AS baskets FROM sizes WHERE size > 0 GROUP BY level, size"""

FAMILY_USER_REACH_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes()) + """
, f AS (SELECT user_id, event_type, unnest(items) AS family_id FROM sessions)
SELECT family_id, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN event_type = 'SALE' THEN user_id END) AS buyers, count(*) AS sessions
FROM f GROUP BY family_id"""

TOP_USERS_SQL = _with(VALID_LOG_CTE) + """
, ev AS (SELECT DISTINCT day, user_id, session_id, products, event_type FROM valid),
per AS (SELECT user_id, count(*) AS events FROM ev GROUP BY user_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank, user_id, events,
                  events / (SELECT count(*) FROM ev)::DOUBLE AS share FROM per)
SELECT rank, user_id, events, share FROM ranked WHERE rank <= 10"""

DAILY_FAMILY_ACTIVITY_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes()) + """
, e AS (SELECT DISTINCT day, user_id, session_id, products, event_type, family_id FROM epf)
SELECT day, family_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY day, family_id, event_type"""

LATE_LOG_ROWS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(day, 'd-[0-9]+')
                 THEN TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_days(CAST(substr(day, 3) AS INTEGER) + 1) END AS day_end
  FROM shop_log
)
SELECT day, user_id, session_id, products, event_type, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(day_end)) / 1000000.0) AS BIGINT) AS late_seconds
FROM t WHERE day_end IS NULL OR arrived_at > day_end + INTERVAL 24 HOUR"""
