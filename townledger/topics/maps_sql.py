"""DuckDB SQL query for the per-topic neighborhood choropleths."""

from townledger.topics.boundaries_sql import polygon_counts_sql
from townledger.topics.crime_sql import TAGGED_OFFENSES
from townledger.topics.historic_sql import TAGGED_RESOURCES
from townledger.topics.permits_sql import TAGGED_PERMITS
from townledger.topics.trees_sql import TAGGED_TREES

TOPIC_LAYERS = f"""
SELECT 'crime' AS topic, * FROM ({polygon_counts_sql(TAGGED_OFFENSES)})
UNION ALL SELECT 'permits', * FROM ({polygon_counts_sql(TAGGED_PERMITS)})
UNION ALL SELECT 'historic', * FROM ({polygon_counts_sql(TAGGED_RESOURCES)})
UNION ALL SELECT 'trees', * FROM ({polygon_counts_sql(TAGGED_TREES)})
"""
