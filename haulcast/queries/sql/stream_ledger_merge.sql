-- uses: ledger_upsert
SELECT * EXCLUDE (response_body, change_kind) FROM ledger_upsert
