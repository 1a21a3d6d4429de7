"""DataFrame-to-DataFrame steps of the expense, budget, portfolio and market jobs."""
