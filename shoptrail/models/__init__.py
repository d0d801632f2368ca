"""Models trained on typed events. Predictive models use only data from before their cutoff."""
