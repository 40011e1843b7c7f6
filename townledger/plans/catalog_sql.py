"""DuckDB SQL for the default pages of the ``inspections_latest`` mart."""

from townledger.topics.inspections_sql import LATEST

ROSTER_PAGES = f"""
SELECT row_no, if(row_no <= 100, 0, 100)::BIGINT AS page_offset, total, permit_id,
       establishment_name, inspection_date, sanitation_score
FROM (SELECT *, count(*) OVER () AS total,
             row_number() OVER (ORDER BY inspection_date DESC, establishment_name, permit_id)
                 AS row_no
      FROM ({LATEST}))
WHERE row_no <= 10100
"""
