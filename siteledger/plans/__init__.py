"""Jobs and queries, organized by domain.

A module contains up to three kinds of functions:

* transformations from DataFrames to a DataFrame;
* jobs, named `run_...`, which take input and output paths;
* queries, which take a session and a data folder and return a DataFrame. A query that runs a job does so
  in a new scratch folder.

A `.sql` file next to a module contains the plain SQL equivalent of a query; see `siteledger.plans.sql`.
"""
