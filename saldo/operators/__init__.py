"""Operators: DataFrame-to-DataFrame functions of the banking ledger."""
