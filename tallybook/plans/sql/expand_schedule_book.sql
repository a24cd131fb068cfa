WITH RECURSIVE {steps},
{book_period},
{expand_book}
SELECT * FROM entries
