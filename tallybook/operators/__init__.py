"""``DataFrame -> DataFrame`` building blocks of the ledger jobs.

Operators are lazy: they only build plans. Jobs in ``tallybook.plans`` run them.
"""
