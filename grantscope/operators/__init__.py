"""DataFrame operators: conformers, ledger, context, aggregates, rankings,
documents and reports. Each takes DataFrames and returns a lazy DataFrame."""
