"""Account identifiers that are stable across deliveries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_id(
    source: Column | str, account_type: Column | str, name: Column | str
) -> Column:
    """Return the first 16 hex digits of the SHA-256 hash of lowercased ``source:type:name``.

    Case and parent are ignored, so renaming the parent or uppercasing the name keeps the same id.
    """
    natural_key = F.lower(F.concat_ws(":", source, account_type, name))
    return F.substring(F.sha2(natural_key, 256), 1, 16)
