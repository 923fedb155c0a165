"""Pure DataFrame -> DataFrame operators.

``prices``     implied prices and closes from swap legs
``positions``  wallet positions and their USD value from swaps
``ledger``     scaled transfers, double-entry ledger, balances, net worth
``merge``      cursor slices and key-based merges used by incremental jobs
``audits``     data quality and activity reports
"""
