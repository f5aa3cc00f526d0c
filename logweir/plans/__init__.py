"""Named queries: functions of a session and a data folder that holds one ``NAME.parquet`` per table.

A query never changes the data folder. One that stands for a job runs that job on scratch tables in the
shared folder and returns what the job stored, so it also serves as a dry run.
"""
