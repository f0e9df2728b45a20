"""The retail migration's jobs and queries, each a function of a session and a data folder.

``data_dir`` holds the input tables and is only read. Where a job writes, ``target_dir`` holds the
reporting tables that it changes and ``output_dir`` receives its reports; left out, each is a new
folder in the shared workspace, which makes the job a rehearsal that touches nothing.
"""
