"""Structured Streaming jobs that keep warehouse tables up to date between scheduled runs.

No watermark is used: an opt-out applies however late it arrives, and a correction may arrive months after its event.
State that can never expire is kept in Parquet tables alongside the results rather than in the executors' state store.
Each micro-batch looks up only its own keys and appends its changes, so shuffle and write volume scale with batch size.
Each job produces the same tables as its batch counterpart, regardless of micro-batch boundaries or replays.
"""
