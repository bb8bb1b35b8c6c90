"""Generic DataFrame operators: tables, summaries, distributions, relational
reports, ordering, sampling, linear and logistic fits, trees, selection and metrics."""
