"""DataFrame transformations, independent of input and output paths.

They are designed for skewed data, where one ticker, one industry or one duplicated row accounts
for a large share of the input:

- Where possible, quotes are reduced with map-side partial aggregation before any window or join.
- Windows are used only on partitions bounded by the date range, such as a stock's daily closes.
- Groups that grow with the market are ranked in slices (`ranking`) and paired in tiles (`joins`).
"""
