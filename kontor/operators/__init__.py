"""DataFrame operators of the ledger, its journal, alerts and ID assignment."""
