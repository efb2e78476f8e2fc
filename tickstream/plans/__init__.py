"""Runnable jobs: each takes a session and the folder holding the landed tables
(``trade_records``, ``feed_frames``, ``asset_metadata``, ``metric_puts``) and returns its
result as a DataFrame. Jobs that keep a table write it under the session's shared
checkpoint folder and return what they wrote, read back."""
