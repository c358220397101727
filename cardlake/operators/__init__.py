"""DataFrame-to-DataFrame operators on cards, people, transactions and markers."""
