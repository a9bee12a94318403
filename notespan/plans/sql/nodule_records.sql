SELECT report_sid, note_type, phrase_no, size_mm, lobe, texture, spiculated, progressing
FROM phrase_nodules
