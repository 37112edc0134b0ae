"""cohortlake: product-analytics lifecycle metrics on Spark.

Raw exports of users, product events, marketing clicks, subscriptions and
feature-flag exposures flow through three layers:

* bronze  - the raw text, unchanged, stamped with the run's load time;
* silver  - cleaned, typed and deduplicated tables, plus source attribution;
* gold    - one row of lifecycle metrics per user record.

Data-quality audits, gold validations and funnel/cohort reports read those
layers.  Every operator is a DataFrame or Column expression, so Spark plans,
partitions and shuffles the work.
"""

from cohortlake.config import Settings
from cohortlake.lake import Lake

__all__ = ["Lake", "Settings"]
