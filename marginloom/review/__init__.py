"""Manual review state and its updates from requests and reruns.

Requests take effect in order, but the final state of each key depends only on its last few requests. They are
therefore aggregated per key and applied in a single merge instead of being replayed sequentially.
"""
