"""Jobs: each reads its input tables from a catalog folder and returns the
result as a DataFrame. Where a result can be stated in plain SQL, the module
carries that SQL next to the job as an independent statement of the answer."""
