"""Reports on the book of business.

`claims`, `policies`, `customers` and `agents` always hold one cleansed row per key: a Silver table, the current
versions of a Gold table, or `get_latest_records` applied to Bronze. A `history` has one row per key and
`modified_date`.
"""
