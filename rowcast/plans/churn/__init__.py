"""Customer churn analysis: load and profile subscriber exports, and predict churn."""
