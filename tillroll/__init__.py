"""tillroll: a Spark warehouse for daily retail invoice-line files.

Each store exports one CSV file per trading day.  tillroll lands those files,
cleans and de-duplicates their lines while keeping file lineage, builds a star
schema (customer, product and calendar dimensions around an invoice-line fact
table), runs the warehouse's data checks, and answers the usual sales questions
over it.  Everything is expressed as DataFrame transformations so that Spark
plans, partitions and shuffles the work.

Layout:

* ``tillroll.functions``  column expressions (parsing, amounts, keys, calendar)
* ``tillroll.sources``    the landing folder: listing, header checks, CSV scans, fetching
* ``tillroll.operators``  DataFrame -> DataFrame steps: cleaning, staging, marts,
  checks, metrics and analytics
* ``tillroll.sinks``      tables, views, SQL and JDBC
* ``tillroll.plans``      jobs and queries bound to a folder of tables
* ``tillroll.streaming``  the same load and marts as Structured Streaming queries
"""

__version__ = "0.1.0"
