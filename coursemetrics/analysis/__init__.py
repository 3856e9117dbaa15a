"""Per-activity statistics, and the summaries, chart data and findings derived from them."""
