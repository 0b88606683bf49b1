"""skyledger: a telescope survey's exposure archive managed as Spark tables.

Inventories raw and processed files, parses headers, calibrations and object
catalogs, enriches them with observing nights and sky coordinates, reconciles
local holdings with remote inventories and observing logs, audits file
integrity, tags science samples and loads new data incrementally.
"""

__version__ = "0.1.0"
