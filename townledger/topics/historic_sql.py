"""DuckDB SQL equivalents of the historic resource queries."""

from townledger.functions.duckdb_sql import (
    POINT_COLUMNS_SQL,
    attribute,
    features,
    top_n_sql,
    whole,
)
from townledger.topics.boundaries_sql import tagged

_YEAR = rf"try_cast(regexp_extract({attribute('YEAR_BUILT')}, '\d\d\d\d') AS INT)"

RESOURCES = f"""
SELECT page_id, feature_no, {whole(attribute("RESOURCE_ID"), "BIGINT")} AS resource_id,
       {attribute("ORIG_NAME")} AS orig_name,
       coalesce(nullif(trim({attribute("STYLE")}, ' '), ''), 'Unspecified') AS style,
       coalesce(nullif(trim({attribute("RANK")}, ' '), ''), 'unranked') AS significance_rank,
       {attribute("RESOURCE_TYPE")} AS resource_type,
       if({_YEAR} BETWEEN 1800 AND 2026, {_YEAR}, NULL) AS year_built, {POINT_COLUMNS_SQL}
FROM {features("historic")}
"""

TAGGED_RESOURCES = tagged(RESOURCES)

BREAKDOWNS = f"""
SELECT breakdown, label, count(*) AS resources, count(DISTINCT style) AS style_count,
       min(year_built) AS oldest_year,
       count_if(significance_rank IN ('I', 'II', 'designated'))::BIGINT AS significant_count
FROM (SELECT *, unnest(['decade', 'style', 'rank', 'all']) AS breakdown,
             unnest([(year_built // 10 * 10)::VARCHAR, style, significance_rank, 'all']) AS label
      FROM ({RESOURCES}))
WHERE label IS NOT NULL
GROUP BY 1, 2
"""

TOP_STYLES = top_n_sql(
    f"SELECT style, count(*) AS resources FROM ({RESOURCES}) GROUP BY style",
    "resources DESC, style",
    12,
)
