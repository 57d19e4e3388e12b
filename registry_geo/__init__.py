"""Spark jobs that prepare and geocode a national company registry.

The library ingests monthly registry snapshots into staged Parquet tables,
selects establishments and companies by municipality or by identifier list,
and attaches coordinates through a cascade of exact address match, nearest
house number within the postal code and stored address-search replies.
Every operator is a DataFrame transformation; I/O happens only at the edges.
"""

__version__ = "0.1.0"
