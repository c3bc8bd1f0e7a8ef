"""sheetwright: turn large Spark tables into many formatted spreadsheet reports.

Spark does the work per row and per cell: numbering report rows, typing cells,
fitting column widths, probing first rows and naming files and sheets. Executors
then stream the sorted rows of each workbook into one ``.xlsx`` file, in parallel,
and the job returns a manifest with one row per requested workbook.
"""

__version__ = "0.1.0"
