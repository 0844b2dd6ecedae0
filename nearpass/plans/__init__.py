"""Jobs that combine operators and storage: fetch, extract, load, verify, replay and maintenance."""
