"""Record linkage for documents whose ERP references are ambiguous, incorrect or missing."""
