"""DataFrame -> DataFrame operators of the reconciliation.

Operators build lazy plans; readers, writers and jobs run them. The two
exceptions say so where they are defined: connected components run one
round at a time (writing each round and checking for convergence), and the
heavy-customer report first computes the ticket total its threshold needs.
The core operators (rules, the join, lists, counts, top N) take optional `by`
columns (for example an upload batch) so
the same plan computes one result per group in a single distributed job.
"""
