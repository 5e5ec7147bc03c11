"""Storage-agnostic DataFrame transformations.

Most take ``by``, a list of grouping columns (such as account, month, daily run or model variant), and process each
group independently. Data may be heavily skewed towards one visitor, account or value, so operators pre-aggregate
before shuffling and use window functions only on partitions bounded by the calendar or a setting.
"""
