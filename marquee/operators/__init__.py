"""DataFrame operators: change feeds, request hygiene, profiles, keyed tables, record audits."""
