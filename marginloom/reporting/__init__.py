"""Reports for management and downstream tools: income statements, document details, search and the BI extract."""
