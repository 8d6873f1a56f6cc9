"""Revenue: licences, subscriptions, monthly recognition, ARR and commissions."""
