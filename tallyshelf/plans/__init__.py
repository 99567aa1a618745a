"""The shop's loads, reports, audits and jobs, composed from the operators."""
