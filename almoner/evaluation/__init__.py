"""Exact model evaluation over prediction tables of any size.

A prediction table has `donor_id`, `actual` and `predicted`, plus grouping columns, usually
cohort, model and split. All groups are evaluated in the same Spark job.
"""
