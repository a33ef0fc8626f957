"""Text corpus preparation for language-model training: profiling, filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents and read only the columns they specify, so other columns may
have any name. Reports return one row per input row, including duplicate rows and null ids, and no rows
for empty input. Filters preserve the input columns. Null text is treated as an empty string.
"""
