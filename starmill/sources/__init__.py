"""Where data comes from and goes to: declared schemas, raw extract
readers, the session's shared scratch folder and the versioned layer store."""

from starmill.sources.extracts import BRONZE_TABLES, read_extract, read_sources
from starmill.sources.scratch import new_scratch_dir, shared_dir

__all__ = ["BRONZE_TABLES", "new_scratch_dir", "read_extract", "read_sources", "shared_dir"]
