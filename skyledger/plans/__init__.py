"""Jobs over an archive folder: each takes ``(spark, root)`` and returns one DataFrame."""
