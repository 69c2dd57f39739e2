"""paddock: batch analytics for dated motor-racing feed drops on Apache Spark.

Sub-packages:

* ``sources``   - feed descriptions, raw drop readers, the feed archive, the raw SQL layer;
* ``functions`` - column expressions (lineage, timestamps, lap-time parsing, keys);
* ``operators`` - upsert/merge/update/delete, sinks, table history;
* ``plans``     - loading drops, presentation marts and analyses;
* ``streaming`` - drop ingestion and live race state with Structured Streaming.
"""

from .session import work_root

__all__ = ["work_root"]
