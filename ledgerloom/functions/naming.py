"""File-name rules of the landing zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A batch candidate: directly inside incoming/, name ending in '.csv' (case-sensitive).
CANDIDATE_PATH_PATTERN = r"^incoming/[^/]+\.csv$"
# The feed day a file's name carries after 'sales_'.
FEED_DAY_PATTERN = r"sales_(\d{4}-\d{2}-\d{2})"
# Archive copies are named '<run time as yyyyMMdd_HHmmss>__<file name>'.
ARCHIVE_TIME_FORMAT = "yyyyMMdd_HHmmss"


def is_candidate(path: Column) -> Column:
    return path.rlike(CANDIDATE_PATH_PATTERN)


def file_name(path: Column) -> Column:
    """The part of the path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_hidden(path: Column) -> Column:
    return file_name(path).rlike(r"^[_.]")


def feed_day(path: Column) -> Column:
    """The valid calendar day named after 'sales_' in the file name, else null."""
    text = F.regexp_extract(file_name(path), FEED_DAY_PATTERN, 1)
    return F.when(text != "", F.to_date(text.try_cast("timestamp_ntz")))


def archive_name(run_time: Column, path: Column) -> Column:
    return F.concat(F.date_format(run_time, ARCHIVE_TIME_FORMAT), F.lit("__"), file_name(path))
