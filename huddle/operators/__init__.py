"""DataFrame operators: pull rules, flattening, history, models, lineups and outcomes."""
