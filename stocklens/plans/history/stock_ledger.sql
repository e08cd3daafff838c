-- uses: exact_ledger
SELECT product_code, branch_code, ledger_date, came::DOUBLE AS quantity_in, went::DOUBLE AS quantity_out,
       balance::DOUBLE AS closing_balance
FROM exact_ledger
