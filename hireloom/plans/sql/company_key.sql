lower(name).regexp_replace('[!-,./:-@\[-^`{-~]', ' ', 'g')
    .regexp_replace('\b(limited|ltd|llp|plc|inc|incorporated|corporation|corp|company|co|llc|uk|international|intl'
        || '|group|holdings|trading as|the)\b', '', 'g')
    .regexp_replace(@space_run, ' ', 'g').trim()
