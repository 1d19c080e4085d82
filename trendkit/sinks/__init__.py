"""Writers: interval text folders, CSV exports, tuple text lines and running totals."""
