"""DataFrame-to-DataFrame operators of the news and registry jobs."""
