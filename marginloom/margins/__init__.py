"""Cost components per sales line, and the contribution margins computed from them.

*Pricing* a component adds two columns to the lines: its amount (null where it does not apply) and a text description
of the amount's origin. Pricing steps are chained, so margins are computed in one pass over the lines without
reaggregation. For storage, the columns are unpivoted to long format so that each component can be replaced independently.
To add a cost component, write a pricing function and add an entry to the registry.
"""
