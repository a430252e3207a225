"""Sources and sinks: raw landings (Parquet or CSV), the bronze copy, and layer stores."""

from rxcost.sources.landing import Landing, MissingInput, bind_by_name, read_csv
from rxcost.sources.store import CatalogStore, PathStore, default_store_dir, shared_dir, use_utc

__all__ = [
    "CatalogStore",
    "Landing",
    "MissingInput",
    "PathStore",
    "bind_by_name",
    "default_store_dir",
    "read_csv",
    "shared_dir",
    "use_utc",
]
