"""Daily exchange feed ingestion: convert raw series and price files into instruments, prices and audits."""
