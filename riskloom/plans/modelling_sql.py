"""DuckDB reference SQL for testing the encoding queries under default settings."""

from riskloom.features.catalog import FULL
from riskloom.plans.features_sql import TRAINING_FEATURES, unpivot_numeric_features

NUMERIC_STANDARDIZATION = f"""
WITH cells AS (SELECT * FROM ({unpivot_numeric_features(TRAINING_FEATURES)}) WHERE split = 'train'),
     medians AS (SELECT feature, median(value) AS fill_value FROM cells GROUP BY feature HAVING count(value) > 0)
SELECT feature, count(*) FILTER (value IS NULL) AS n_missing, fill_value, avg(filled) AS center,
       CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS spread
FROM (SELECT *, coalesce(value, fill_value) AS filled FROM cells JOIN medians USING (feature))
GROUP BY feature, fill_value
"""

CATEGORY_ENCODING = f"""
WITH train AS (SELECT {", ".join(FULL.categorical)} FROM ({TRAINING_FEATURES}) WHERE split = 'train')
SELECT *, CASE WHEN infrequent THEN feature || ':infrequent' ELSE feature || '=' || category END AS indicator
FROM (
    SELECT feature, category, count(*) AS n, 100 * count(*) < (SELECT count(*) FROM train) AS infrequent
    FROM train UNPIVOT (category FOR feature IN ({", ".join(FULL.categorical)})) GROUP BY feature, category
)
"""
