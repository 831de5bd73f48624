"""Models trained on the transactions. Predictive models use only data from before their cutoff."""
