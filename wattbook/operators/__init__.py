"""DataFrame-to-DataFrame transformations. They do not open files and are composed by the jobs in `plans`."""
