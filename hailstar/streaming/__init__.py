"""Streaming jobs that update tables incrementally as trip files arrive.

Trips can arrive years late, and clock errors put some timestamps decades in the future, so no
watermark would be correct. The jobs therefore keep no state in Spark: each micro-batch is merged
into the few table partitions it affects. Every job returns its running ``StreamingQuery``.
"""
