WITH RECURSIVE {statement_lines},
{exports_ledger}
SELECT * FROM exports_ledger
