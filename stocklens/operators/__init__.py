"""Reusable DataFrame transformations for the jobs in `stocklens.plans`.

A *key* consists of a product code and a branch code, and is *non-null* when neither is null.
*Measures* are the non-key columns that `measures.aggregate_by_key` aggregates.
"""
