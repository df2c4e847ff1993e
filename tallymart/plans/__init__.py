"""Read-only analyses, each a function from DataFrames to a DataFrame.

`tallymart.plans.queries` runs them on the tables in a warehouse directory.

Unless documented otherwise, sales rows are used as is: duplicates are kept, currencies are not converted,
strings are compared exactly, null keys form their own group, and a sum with no non-null inputs is null.
"""
